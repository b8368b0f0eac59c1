-- uses: bases_history
-- Base rows current at 2026-03-25 00:00:00.
SELECT base, base_name, state_abv, state, phone_number, primary_key, valid_from, valid_to FROM bases_history
WHERE valid_from <= TIMESTAMP '2026-03-25 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-03-25 00:00:00')
