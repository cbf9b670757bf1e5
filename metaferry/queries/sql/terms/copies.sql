SELECT resource_name AS copy_name FROM target_catalog WHERE transfer_status IS NOT NULL
