-- uses: latest_rows copies
SELECT kind, resource_name, wanted_name, count(*) OVER (PARTITION BY wanted_name) AS claimants,
       wanted_name IN (SELECT resource_name FROM target_catalog WHERE transfer_status IS NULL)
           AS taken_natively,
       fallback_name, fallback_name IN (SELECT copy_name FROM copies) AS fallback_exists
FROM (
    SELECT DISTINCT kind, rebuilt_name AS resource_name,
           if(kind = 'ENTRY_GROUP', rebuilt_name,
              'projects/' || parsed.p || '/locations/global/aspectTypes/' || parsed.i
           ) AS wanted_name,
           wanted_name || '_' || parsed.l AS fallback_name
    FROM latest_rows WHERE parsed IS NOT NULL
)
QUALIFY claimants > 1 OR taken_natively
