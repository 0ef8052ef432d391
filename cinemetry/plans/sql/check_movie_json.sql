SELECT doc FROM movie_docs
WHERE doc IS NOT NULL AND NOT regexp_matches(doc, '^\s*$') AND NOT json_valid(doc)
