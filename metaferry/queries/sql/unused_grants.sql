-- uses: resource_policies calls
WITH granted AS (
    SELECT DISTINCT resource_name, g.role AS role_name, g.member,
           translate(g.member, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS who
    FROM (SELECT resource_name, unnest(grants) AS g FROM resource_policies)
    WHERE regexp_matches(g.member, '^(user:|serviceAccount:|principal://)')
), used AS (
    SELECT root AS resource_name, event_time,
           translate(principal, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS who
    FROM calls
)
SELECT resource_name, role_name, member, last_call_elsewhere
FROM granted
ANTI JOIN used USING (resource_name, who)
LEFT JOIN (SELECT who, max(event_time) AS last_call_elsewhere FROM used GROUP BY who) USING (who)
