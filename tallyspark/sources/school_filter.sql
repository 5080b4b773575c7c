-- With no tenant named, every vote row is kept unchanged.
SELECT school_id, vote_id, session_id, vote, voted_at FROM votes
