-- uses: calls
-- The least project id spreads through shared writers until no project's label improves.
WITH RECURSIVE writes AS (
    SELECT DISTINCT project_id, principal FROM calls WHERE is_write AND principal <> ''
), waves(project_id, wave_id) USING KEY (project_id) AS (
    SELECT DISTINCT project_id, project_id FROM calls
    UNION ALL
    SELECT b.project_id, min(offer.wave_id)
    FROM (
        SELECT principal, min(wave_id) AS wave_id
        FROM waves JOIN writes USING (project_id) GROUP BY principal
    ) offer
    JOIN writes b USING (principal)
    JOIN recurring.waves known ON known.project_id = b.project_id
    WHERE offer.wave_id < known.wave_id
    GROUP BY b.project_id
)
SELECT project_id, wave_id, wave_size, wave_writers
FROM waves JOIN (
    SELECT wave_id, count(DISTINCT project_id) AS wave_size,
           count(DISTINCT principal) AS wave_writers
    FROM waves LEFT JOIN writes USING (project_id) GROUP BY wave_id
) USING (wave_id)
