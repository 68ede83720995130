SELECT patterns[1] AS pattern, duration FROM stored_phases WHERE npatterns = 1 AND len(patterns) = 1
