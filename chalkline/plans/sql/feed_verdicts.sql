-- Each raw response with its verdict and, if that is ok, its array's elements.
SELECT response_id, league_id, fetched_at,
       CASE WHEN http_status != 200 THEN 'http_error'
            WHEN json_text IS NULL OR NOT json_valid(json_text) THEN 'malformed'
            WHEN json_type(json_text) != 'ARRAY' THEN 'malformed'
            WHEN json_array_length(json_text) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       json_extract(if(verdict = 'ok', json_text, '[]'), '$[*]') AS elements
FROM odds_responses
