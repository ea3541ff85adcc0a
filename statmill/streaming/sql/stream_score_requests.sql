SELECT request_id, position, label, score, version FROM served_inputs
