-- One row per later, non-empty line of an offer file and distinct name in its header, with that field's text.
with headers as (
    select file_name, min(line_no) as header_no, arg_min(line_text, line_no) as header_text
    from export_lines group by all
), separators as (
    select file_name, header_no, mark
    from headers, (values (',', 1), (';', 2), (chr(9), 3)) marks(mark, preference)
    qualify row_number() over (partition by file_name order by length(replace(header_text, mark, '')), preference) = 1
), split as (
    select file_name, line_no, header_no,
        list_transform(
            regexp_extract_all(line_text || mark, '("(?:[^"]|"")*"|[^' || mark || ']*)' || mark, 1),
            lambda f: nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')
        ) as fields
    from export_lines join separators using (file_name)
    where line_text <> ''
), named as (
    select file_name, fields as headings, unnest(list_distinct(fields)) as heading from split where line_no = header_no
)
select file_name, line_no, heading, fields[list_position(headings, heading)] as field,
    try_cast(regexp_extract(fields[list_position(headings, heading)], '^-?\d+(\.\d+)?$') as double) as number
from split left join named using (file_name)
where line_no > header_no
