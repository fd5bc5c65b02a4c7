WITH p AS (
  SELECT id, specs,
         CASE WHEN specs IS NOT NULL AND json_valid(specs) AND json_type(specs) = 'ARRAY'
              THEN json_extract(specs, '$[*]') END AS elems
  FROM products),
v AS (
  SELECT id, specs, elems,
         CASE WHEN specs IS NULL THEN true
              WHEN elems IS NULL THEN false
              ELSE coalesce(list_bool_and(list_transform(elems, lambda x:
                     json_type(x) = 'NULL' OR (json_type(x) = 'OBJECT' AND coalesce(list_bool_and(list_transform(
                       list_filter(json_keys(x), lambda k: lower(k) IN ('spec_name', 'spec_value')),
                       lambda k: json_type(x, '$."' || k || '"') IN ('VARCHAR', 'NULL'))), true)))), true)
         END AS valid
  FROM p)
SELECT id, valid,
       CASE WHEN specs IS NULL THEN []
            WHEN valid THEN list_transform(elems, lambda x: CASE WHEN json_type(x) = 'NULL'
                 THEN {'name': '', 'value': ''}
                 ELSE {'name': coalesce(list_last(list_filter(list_transform(
                                 list_filter(json_keys(x), lambda k: lower(k) = 'spec_name'),
                                 lambda k: json_extract_string(x, '$."' || k || '"')), lambda s: s IS NOT NULL)), ''),
                       'value': coalesce(list_last(list_filter(list_transform(
                                 list_filter(json_keys(x), lambda k: lower(k) = 'spec_value'),
                                 lambda k: json_extract_string(x, '$."' || k || '"')), lambda s: s IS NOT NULL)), '')}
                 END) END AS specs
FROM v
