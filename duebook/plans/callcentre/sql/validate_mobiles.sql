-- uses: contacts
SELECT object_type, object_id, mobile_number, if(is_valid, 'valid', 'invalid') AS validity
FROM contacts
WHERE phone IS NOT NULL
