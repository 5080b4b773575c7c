-- Every vote stored once, unchanged.
SELECT school_id, vote_id, session_id, vote, voted_at FROM votes
