WITH RECURSIVE dense AS (
    SELECT *, [cell_y, cell_x] AS cell
    FROM grid_cells
    WHERE incident_count >= (SELECT avg(incident_count) FROM grid_cells)
), touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM dense a JOIN dense b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reachable AS (
    SELECT cell AS origin, cell FROM dense
    UNION
    SELECT origin, neighbour FROM reachable JOIN touching USING (cell)
), regions AS (
    SELECT cell, min(origin) AS region FROM reachable GROUP BY cell
)
SELECT cell_y, cell_x, incident_count, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(incident_count) OVER (PARTITION BY region))::BIGINT AS region_incidents
FROM dense JOIN regions USING (cell)
