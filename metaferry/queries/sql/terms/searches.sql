-- uses: current_projects
-- The six catalog searches of each known project.
SELECT scope, unnest(search)
FROM (
    SELECT DISTINCT project_id AS scope, unnest([
        {resource_type: 'tag_template', is_transferred: true, is_public: true},
        {resource_type: 'tag_template', is_transferred: true, is_public: false},
        {resource_type: 'tag_template', is_transferred: false, is_public: true},
        {resource_type: 'tag_template', is_transferred: false, is_public: false},
        {resource_type: 'entry_group', is_transferred: true, is_public: NULL},
        {resource_type: 'entry_group', is_transferred: false, is_public: NULL}
    ]) AS search
    FROM current_projects
)
