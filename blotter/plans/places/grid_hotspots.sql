SELECT c.cell_y, c.cell_x, c.incident_count, count(*)::INT AS nearby_cells,
       sum(o.incident_count)::BIGINT AS nearby_count,
       (nearby_count - m * nearby_cells)
           / nullif(s * sqrt(nearby_cells * (n - nearby_cells) / nullif(n - 1, 0)), 0) AS z_score
FROM grid_cells c
JOIN grid_cells o ON abs(o.cell_y - c.cell_y) <= 1 AND abs(o.cell_x - c.cell_x) <= 1
CROSS JOIN (
    SELECT count(*) AS n, avg(incident_count) AS m, stddev_pop(incident_count) AS s FROM grid_cells
)
GROUP BY c.cell_y, c.cell_x, c.incident_count, n, m, s
