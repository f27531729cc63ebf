SELECT f[1] AS family,
       f[2] AS start_date,
       f[3] AS end_date,
       f[4] AS campaign_type
FROM {_export_fields}
WHERE export = 'campaigns'
