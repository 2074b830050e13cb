-- The runs scheduled from 24 hours before 02:00 on 1 January 2025.
SELECT * FROM task_runs WHERE scheduled_time >= TIMESTAMP '2025-01-01 02:00:00' - INTERVAL 24 HOURS
