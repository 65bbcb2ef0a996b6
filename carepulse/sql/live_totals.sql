SELECT baseline, registrations, total_patients, last_update FROM l_totals
