-- uses: calls_by_category_and_trend AS calls_in_cells, group_metrics
SELECT unnest(cell), * EXCLUDE (cell, customer_cell) FROM group_metrics
