SELECT c.card_id, c.member_id, s.score
FROM card_member c JOIN member_score s ON c.member_id = s.member_id
