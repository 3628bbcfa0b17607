SELECT table_name, column_name, row_id
FROM $warehouse_cells
WHERE cell IS NULL AND column_name NOT IN ('utcdate', 'termination')
