SELECT * FROM {{events/routed_messages}} WHERE error_reason IS NULL
