-- uses: resource_policies
WITH held AS (
    SELECT name, len(members) AS size, unnest(members) AS member
    FROM (SELECT members, min(resource_name) AS name FROM resource_policies GROUP BY members)
)
SELECT a.name AS resource_a, b.name AS resource_b, count(*) AS shared_members,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM held a JOIN held b ON a.member = b.member AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
