SELECT coalesce(sum(duration), 0)::BIGINT AS total_idle_duration FROM stored_phases WHERE state = 'idle'
