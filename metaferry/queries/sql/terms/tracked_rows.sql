-- uses: log_rows
SELECT * FROM log_rows WHERE service_name = 'oldcatalog.api.example' AND has_tracked_method
