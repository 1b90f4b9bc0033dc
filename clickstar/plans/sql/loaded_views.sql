-- What loading `incoming` adds to a star that holds `stored_views` and `stored_locations`.
WITH locations AS (
    SELECT * FROM (
        SELECT ip_address, domain, country_code, 0 AS arrival FROM stored_locations
        UNION ALL
        SELECT ip_address, domain, country_code, arrival FROM incoming
    )
    QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY arrival) = 1
)
SELECT e.* EXCLUDE (domain, country_code), l.domain, l.country_code
FROM incoming e
ANTI JOIN stored_views USING (view_id)
LEFT JOIN locations l USING (ip_address)
QUALIFY row_number() OVER (PARTITION BY e.view_id ORDER BY e.arrival) = 1
