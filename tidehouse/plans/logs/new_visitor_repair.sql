WITH {{logs}}
SELECT seq, mid, day, flag AS is_new, flag IS DISTINCT FROM repaired.is_new AS cleared
FROM repaired
