-- Each response, with its body as "document" if that is a whole JSON object.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
          END AS document
FROM registry_responses
