with words as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) as term from documents
), asked as (
    select distinct item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) as term from benchmark
), corpus as (
    select count(distinct doc_id) as documents, count(*) as terms from words
), postings as (
    select doc_id, term, count(*) as tf from words group by all
), weights as (
    select term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::bigint as weight
    from postings, corpus group by term, documents
), lengths as (
    select doc_id, 50 + 50 * count(*) * documents // terms as percent
    from words, corpus group by doc_id, documents, terms
), scores as (
    select item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 20 * percent)))::bigint as score
    from asked join weights using (term) join postings using (term) join lengths using (doc_id) group by all
)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 50
