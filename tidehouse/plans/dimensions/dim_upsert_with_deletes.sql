WITH {{changes}}, {{rules}}, {{routing}}, {{cells}}
SELECT dim_table, row_key, field, content
FROM cell_values AS cell
WHERE NOT EXISTS (
    SELECT 1 FROM writes
    WHERE operation = 'delete' AND writes.dim_table = cell.dim_table
      AND writes.row_key = cell.row_key AND writes.seq >= cell.seq
)
QUALIFY seq = max(seq) OVER (PARTITION BY dim_table, row_key, field) AND content IS NOT NULL
