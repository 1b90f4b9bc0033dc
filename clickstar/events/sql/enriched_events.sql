WITH addressed AS {{events/valid_events}}
SELECT * FROM {{events/with_attributes}}
