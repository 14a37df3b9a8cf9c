regexp_extract_all(${lower_case_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
