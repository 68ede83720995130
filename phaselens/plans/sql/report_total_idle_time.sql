SELECT coalesce(sum(duration), 0)::BIGINT AS total_idle_duration FROM text_phases WHERE state = 'idle'
