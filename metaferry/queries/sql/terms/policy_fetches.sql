-- uses: scoped_rows
SELECT *, part[2] AS project_id, part[4] AS location, part[6] AS resource_id,
       CASE WHEN managing_system = 'SOURCE' THEN NULL
            WHEN kind = 'TAG_TEMPLATE' OR part[4] = 'global' THEN 'us-central1'
            ELSE part[4] END AS routing_location
FROM (
    SELECT *, string_split(
               if(managing_system = 'SOURCE', resource_name, target_resource_name), '/') AS part
    FROM scoped_rows
)
WHERE part[1] = 'projects' AND part[2] <> '' AND part[3] = 'locations' AND part[4] <> ''
  AND list_contains(collections, part[5]) AND part[6] <> ''
