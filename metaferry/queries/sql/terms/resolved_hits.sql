-- uses: search_hits copies
SELECT h.*, coalesce(direct.copy_name, suffixed.copy_name) AS copy_name
FROM (
    SELECT *, if(kind = 'ENTRY_GROUP', resource_name,
                 'projects/' || project_id || '/locations/global/aspectTypes/' || resource_id
           ) AS wanted
    FROM search_hits
) h
LEFT JOIN copies direct ON direct.copy_name = wanted
LEFT JOIN copies suffixed ON suffixed.copy_name = wanted || '_' || location
