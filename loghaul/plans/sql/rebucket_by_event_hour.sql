-- R itself: every good access row with its event-hour job_id.
SELECT * FROM r
