with worded as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from (select false as is_item, doc_id as id, text from documents union all select true, item_id, text from benchmark)
), widths as (
    select distinct least(len(words), 10) as width from worded where is_item and len(words) > 0
), phrases as (
    select is_item, id, width, unnest(range(1, len(words) - width + 2)) as place, unnest(
        list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))
    ) as phrase
    from worded, widths where not is_item or width = least(len(words), 10)
), hits as (
    select doc.id, item.id::varchar as item_id, unnest(range(doc.place, doc.place + doc.width)) as word
    from phrases doc join phrases item using (phrase) where item.is_item and not doc.is_item
), found as (
    select id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as items
    from hits group by id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, n_hit is not null as contaminated
from worded left join found using (id) where not is_item
