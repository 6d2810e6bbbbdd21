SELECT line_no, fields[3] AS rating_text, rating FROM parsed_lines
