WITH cards AS (SELECT DISTINCT card_id, member_id FROM card_member)
SELECT c.card_id, c.member_id AS holder_id, s.score
FROM cards c LEFT JOIN member_score s ON c.member_id = s.member_id
