-- uses: all_policies
SELECT * FROM all_policies WHERE is_live
