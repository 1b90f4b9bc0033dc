SELECT * FROM {{events/valid_events}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1
