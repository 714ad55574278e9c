-- Salted SHA-256 pseudonyms.
SELECT id, 'anon_' || substr(sha256('lab-salt-01' || id), 1, 32) AS pseudonym FROM patients
