-- Data lines whose CSV field count differs from their file header's.  Quoted
-- runs (a quote to the next quote, or to the end of the line) are removed
-- before counting the commas that separate fields.
WITH counted AS (
  SELECT file_name, line_no,
    CAST(len(string_split(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',')) AS INTEGER) AS field_count
  FROM record_lines
  WHERE line_no = 1 OR line <> ''
)
SELECT d.file_name, d.line_no, d.field_count, h.field_count AS header_count
FROM counted d
JOIN counted h ON h.file_name = d.file_name AND h.line_no = 1
WHERE d.line_no > 1 AND d.field_count <> h.field_count
