-- Every API response; `document` is its JSON if the response is good, else null.
SELECT *, CASE WHEN status < 400 AND json_valid(body) THEN body END AS document
FROM api_responses
