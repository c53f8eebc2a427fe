-- with: _lineage
SELECT feed, target, poll_id, prev_poll_id, session_id FROM lin
