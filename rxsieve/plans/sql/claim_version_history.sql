WITH versions AS (
    SELECT
        message_id, claim_id, message_type,
        row_number() OVER in_order::INTEGER AS version_no,
        sent_at AS valid_from,
        lead(sent_at) OVER in_order AS valid_to,
        valid_to IS NULL AND message_type != 'VOID' AS is_current,
        to_json(m) AS this,
        lag(to_json(m)) OVER in_order AS earlier
    FROM (${version_messages}) m
    WINDOW in_order AS (PARTITION BY claim_id ORDER BY sent_at, message_id)
)
SELECT
    * EXCLUDE (this, earlier),
    -- The claim's own columns follow the five of the message.
    if(version_no > 1, coalesce(array_to_string(
        [c FOR c IN json_keys(this)[6:] IF (this ->> c) IS DISTINCT FROM (earlier ->> c)],
        ','
    ), ''), NULL) AS changed_columns
FROM versions
