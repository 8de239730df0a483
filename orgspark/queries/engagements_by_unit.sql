-- Engagements and distinct persons of one engagement type per unit of the organisation.
-- Parameters: :type_title (engagement type) and :prefix (organisation path prefix).
SELECT u.unit_id,
       u.name AS unit_name,
       u.path AS unit_path,
       count(*) AS engagements,
       count(DISTINCT e.person_id) AS persons
FROM engagements e
JOIN org_units u ON u.unit_id = e.unit_id
WHERE e.type_title = :type_title
  AND startswith(u.path, :prefix)
GROUP BY u.unit_id, u.name, u.path
