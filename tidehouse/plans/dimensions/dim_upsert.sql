WITH {{changes}}, {{rules}}, {{routing}}, {{cells}}
SELECT * FROM final_cells
