SELECT db, tb, dt, key_values, ts, row_text
FROM (SELECT *, [image[name] FOR name IN key_names] AS key_values FROM row_image WHERE pk IS NULL)
WHERE len(key_values) > 0 AND list_count(key_values) = len(key_values)
QUALIFY row_number() OVER (PARTITION BY db, tb, dt, key_values ORDER BY event_order DESC) = 1
    AND op <> 'DELETE'
