WITH RECURSIVE logins AS (
    SELECT DISTINCT device_id,
           nullif(translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS account
    FROM {{events/valid_events}}
    WHERE device_id <> ''
), links AS (
    SELECT DISTINCT a.account, b.account AS other FROM logins a JOIN logins b USING (device_id)
), reach (account, device_id) AS (
    SELECT account, min(device_id) FROM logins GROUP BY account
    UNION
    SELECT other, device_id FROM reach JOIN links USING (account)
), labelled AS (
    SELECT l.*, min(coalesce(r.device_id, l.device_id)) OVER (PARTITION BY l.device_id)
               AS identity_id
    FROM logins l
    LEFT JOIN (SELECT account, min(device_id) AS device_id FROM reach GROUP BY ALL) r
        USING (account)
)
SELECT DISTINCT device_id, identity_id,
       count(DISTINCT device_id) OVER (PARTITION BY identity_id) AS devices,
       count(DISTINCT account) OVER (PARTITION BY identity_id) AS accounts
FROM labelled
