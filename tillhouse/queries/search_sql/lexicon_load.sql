SELECT DISTINCT if(contains(file_path, '/'), split_part(file_path, '/', 1), '') AS list_name,
    regexp_replace(piece, '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g') AS word
FROM (SELECT file_path, unnest(regexp_split_to_array(content, '[\n,]')) AS piece FROM word_files)
WHERE ends_with(file_path, '.txt') AND word != ''
