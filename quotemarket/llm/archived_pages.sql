with payloads as (
    select page_id, coalesce(html, '') as payload, max(page_id) over (partition by coalesce(html, '')) as original
    from pages
)
select page_id, strlen(payload) as payload_bytes,
    -- Base 32 spells every five hex digits as four letters.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(('0x' || substr(sha1(payload), i // 4 * 5 + 1, 5))::int >> 15 - i % 4 * 5) % 32 + 1]
        for i in range(32)
    ], '') as payload_digest,
    if(page_id = original, 'response', 'revisit') as record_type,
    nullif(original, page_id) as refers_to,
    true as intact
from payloads
