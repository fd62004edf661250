SELECT msg_id, value, reason FROM rejects
