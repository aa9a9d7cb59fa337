-- The streamed event-hour rows equal the rebucketed rows.
SELECT * FROM r
