with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), shingles as (
    select distinct doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))
    ) as shingle
    from worded where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as size from worded left join shingles using (doc_id) group by doc_id
), meetings as (
    select a.doc_id as one, b.doc_id as other, count(*) as common
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id group by all
), links as (
    select one, other from meetings join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 75 * (a.size + b.size - common)
), reach(doc_id, reached) as (
    select doc_id, doc_id from sizes
    union
    select doc_id, other from reach join links on one = reached
)
select doc_id, size as n_shingles,
    (select min(reached) from reach where reach.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where one = sizes.doc_id) as n_links
from sizes
