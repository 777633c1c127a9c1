WITH RECURSIVE {{payments}}, {{outcomes}}
SELECT * EXCLUDE (status) FROM outcomes WHERE status = 'matched'
