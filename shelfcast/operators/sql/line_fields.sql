SELECT *, [trim(field, ' ' || chr(13)) FOR field IN string_split(raw_line, ',')] AS f FROM csv_lines
