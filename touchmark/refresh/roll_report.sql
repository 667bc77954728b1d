SELECT * FROM (${clicks_installs_engagement}) WHERE log_date >= DATE '2015-10-02'
