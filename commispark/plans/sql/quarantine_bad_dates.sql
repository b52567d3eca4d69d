-- Sales rows whose non-empty deactivation-date text is not a valid date in
-- an accepted form.
SELECT line_no, source_file, fec_desactiva FROM activations
WHERE fec_desactiva IS NOT NULL AND trim(fec_desactiva) <> ''
  AND coalesce(
        CASE WHEN regexp_full_match(fec_desactiva, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(fec_desactiva, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(fec_desactiva, '\d{1,2}/\d{1,2}/\d{4}')
             THEN try_strptime(fec_desactiva, '%d/%m/%Y') END,
        CASE WHEN regexp_full_match(fec_desactiva, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(fec_desactiva, '%d/%m/%Y %H:%M') END) IS NULL
