WITH RECURSIVE {{payments}}, {{outcomes}}
SELECT * FROM outcomes
