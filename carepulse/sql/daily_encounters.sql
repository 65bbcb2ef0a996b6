SELECT day, organization, encounters FROM l_daily
