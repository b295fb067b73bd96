-- The position of each category among those of its feature.
SELECT DISTINCT feature, category,
       (dense_rank() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code
FROM ${category_cells}
WHERE row_id IS NOT NULL
