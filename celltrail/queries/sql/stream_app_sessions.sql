SELECT hash_number_a, session_start, session_end, n_logs FROM app_sessions
