SELECT insert_id, make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(event_time))::DATE AS log_date,
       epoch_us(receive_time) - epoch_us(event_time) AS delay, project_id,
       payload.service_name, payload.method_name, payload.resource_name, payload.user_agent,
       payload.status_code, payload.authentication_info.principal_subject,
       payload.authentication_info.principal_email,
       coalesce(payload.authentication_info.principal_subject,
                'user:' || payload.authentication_info.principal_email) AS principal,
       [a.permission_type FOR a IN payload.authorization_info] AS permission_types,
       list_has_any(permission_types, ['DATA_WRITE', 'ADMIN_WRITE']) IS TRUE AS is_write,
       coalesce(payload.status_code, 0) <> 0 AS is_failure,
       nullif(regexp_extract(payload.resource_name,
           '^projects/[^/]+/locations/[^/]+/(entryGroups|tagTemplates|aspectTypes)/[^/]+'), ''
       ) AS root,
       nullif(regexp_extract(principal, '^serviceAccount:[^@]+@([^@]+)\.iam\.example$', 1), '')
           AS home_project,
       CASE WHEN regexp_matches(payload.method_name, 'TagTemplate(s|Field)?$') THEN 'TAG_TEMPLATE'
            WHEN regexp_matches(payload.method_name, '(EntryGroups?|ListEntries)$')
                THEN 'ENTRY_GROUP'
            WHEN regexp_matches(payload.method_name, 'Tags?$') THEN 'TAG'
            WHEN regexp_matches(payload.method_name, 'Entry$') THEN 'ENTRY'
            ELSE '' END AS resource_type,
       regexp_full_match(payload.method_name, 'oldcatalog\.v1\.Catalog\.('
           || '(Get|Create|Update|Delete)(EntryGroup|Entry|TagTemplate)'
           || '|(Create|Update|Rename|Delete)TagTemplateField|(Create|Update|Delete)Tag'
           || '|(List|Reconcile)Tags|List(EntryGroups|Entries)|LookupEntry|SearchEntries'
           || '|ModifyEntry(Overview|Contacts)|RenameTagTemplateFieldEnumValue|[GS]etIamPolicy)'
       ) AS has_tracked_method
FROM audit_log
