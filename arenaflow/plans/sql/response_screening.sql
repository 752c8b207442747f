-- Fetched responses judged one by one: valid JSON, no auth, rate-limit or server error, JSON content on 200.
SELECT response_id, endpoint, request_key, status_code,
       COALESCE(json_valid(body), false)
         AND status_code NOT IN (401, 403, 429) AND status_code < 500
         AND (status_code <> 200 OR contains(lower(content_type), 'application/json')) AS accepted
FROM api_responses
