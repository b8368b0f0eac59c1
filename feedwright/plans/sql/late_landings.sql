-- Documents overtaken by a later pull of the same feed that landed earlier.
SELECT d.doc_id, d.feed, d.pulled_at, d.landed_at, count(*) AS overtaken_by,
       (epoch_us(d.landed_at) - epoch_us(d.pulled_at)) / 3.6e9 AS hours_late
FROM docket_documents d JOIN docket_documents e
  ON e.feed = d.feed AND e.pulled_at > d.pulled_at AND e.landed_at < d.landed_at AND e.doc_id <> d.doc_id
GROUP BY d.doc_id, d.feed, d.pulled_at, d.landed_at
