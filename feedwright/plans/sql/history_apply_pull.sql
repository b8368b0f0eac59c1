-- uses: bases_history
-- Merging the latest pull into the history of the earlier pulls leaves the full base history.
SELECT * FROM bases_history
