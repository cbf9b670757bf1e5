-- uses: calls scopes
WITH RECURSIVE edges AS (
    SELECT DISTINCT home_project, project_id FROM calls WHERE home_project IS NOT NULL
), reach(project_id, hops, via_project) USING KEY (project_id) AS (
    SELECT project_id, 0, NULL::VARCHAR FROM scopes WHERE scope = 'projects/730000000001'
    UNION ALL
    SELECT home_project, min(hops) + 1, min(project_id)
    FROM reach JOIN edges USING (project_id)
    WHERE home_project NOT IN (SELECT project_id FROM recurring.reach)
    GROUP BY home_project
)
SELECT * FROM reach
