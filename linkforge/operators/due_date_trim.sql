-- Every calendar row with its due-date text trimmed of Unicode white space.
SELECT run_date, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS due_date_text FROM due_calendar
